"""The form definition as Python values and as a Spark schema.

The definition is a small table (one row per form field); reading it to the
driver to build column expressions and schemas is the only driver-side work
the jobs do with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from formtally.form import field_sql_type


@dataclass(frozen=True)
class Field:
    name: str
    pos: int
    section: str | None
    field_type: str
    required: bool
    choices: tuple | None

    @property
    def sql_type(self) -> str:
        return field_sql_type(self.name, self.field_type)


def read_fields(form_fields: DataFrame) -> list:
    """The fields in form order."""
    rows = form_fields.collect()
    fields = [Field(r["field_name"], int(r["field_pos"]), r["section"], r["field_type"],
                    bool(r["required"]), tuple(r["choices"]) if r["choices"] is not None else None)
              for r in rows]
    return sorted(fields, key=lambda f: f.pos)


def form_struct(fields: list) -> T.StructType:
    """The typed schema of the submissions table, columns in form order."""
    return T.StructType([T.StructField(f.name, T._parse_datatype_string(f.sql_type), True)
                         for f in fields])
