"""Column roles: which columns of a table the report treats as age, gender,
critical, numeric, categorical, fraud, amount or group.

Roles are read from the schema only (names compared in lower case, types by
class), so resolving them never touches the data. An explicit column passed
to an operator always overrides the role.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimlens.functions.expressions import qcol

# Name fragments (lower case) that mark each role.
GENDER_KEYWORDS = ("gender", "sex")
CRITICAL_KEYWORDS = ("fraud", "claim", "amount", "state", "type")
FRAUD_KEYWORDS = ("fraud",)
AMOUNT_KEYWORDS = ("amount", "claim")
GROUP_KEYWORDS = ("state", "type")
AGE_NAME = "age"

# How many columns a role takes, in schema order.
CRITICAL_LIMIT = 5
NUMERIC_LIMIT = 8
SCATTER_LIMIT = 4
CATEGORICAL_LIMIT = 4


class MissingRoleError(LookupError):
    """Raised when an operator needs a role column that the table lacks."""


def _matches(name: str, keywords: Sequence[str]) -> bool:
    lowered = name.lower()
    return any(k in lowered for k in keywords)


def columns_by_name(
    schema: T.StructType, keywords: Sequence[str], exact: bool = False, limit: int | None = None
) -> list[str]:
    """Names of the fields whose lower-cased name contains (or equals) a keyword."""
    if exact:
        found = [f.name for f in schema.fields if f.name.lower() in keywords]
    else:
        found = [f.name for f in schema.fields if _matches(f.name, keywords)]
    return found if limit is None else found[:limit]


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.NumericType)


def columns_by_type(schema: T.StructType, kind: str, limit: int | None = None) -> list[str]:
    """Names of the numeric (``kind='numeric'``) or string (``kind='string'``) fields."""
    if kind == "numeric":
        found = [f.name for f in schema.fields if is_numeric(f.dataType)]
    elif kind == "string":
        found = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        raise ValueError(f"unknown column kind {kind!r}; use 'numeric' or 'string'")
    return found if limit is None else found[:limit]


@dataclass(frozen=True)
class ColumnRoles:
    """The resolved role columns of one table."""

    age: str | None
    gender: str | None
    critical: list[str] = field(default_factory=list)
    numeric: list[str] = field(default_factory=list)
    scatter: list[str] = field(default_factory=list)
    categorical: list[str] = field(default_factory=list)
    fraud: str | None = None
    amount: str | None = None
    group: str | None = None

    def as_rows(self) -> list[tuple[str, int, str]]:
        rows: list[tuple[str, int, str]] = []
        for role in ("age", "gender", "critical", "numeric", "scatter", "categorical",
                     "fraud", "amount", "group"):
            value = getattr(self, role)
            names = value if isinstance(value, list) else ([value] if value else [])
            rows.extend((role, rank, name) for rank, name in enumerate(names, start=1))
        return rows


def _first(names: list[str]) -> str | None:
    return names[0] if names else None


def resolve_roles(schema: T.StructType) -> ColumnRoles:
    """Resolve every role from a schema, first matches in schema order."""
    numeric = columns_by_type(schema, "numeric", NUMERIC_LIMIT)
    amount = [
        f.name for f in schema.fields
        if _matches(f.name, AMOUNT_KEYWORDS) and is_numeric(f.dataType)
    ]
    return ColumnRoles(
        age=_first(columns_by_name(schema, (AGE_NAME,), exact=True)),
        gender=_first(columns_by_name(schema, GENDER_KEYWORDS)),
        critical=columns_by_name(schema, CRITICAL_KEYWORDS, limit=CRITICAL_LIMIT),
        numeric=numeric,
        scatter=numeric[:SCATTER_LIMIT],
        categorical=columns_by_type(schema, "string", CATEGORICAL_LIMIT),
        fraud=_first(columns_by_name(schema, FRAUD_KEYWORDS)),
        amount=_first(amount),
        group=_first(columns_by_name(schema, GROUP_KEYWORDS)),
    )


def require(column: str | None, role: str) -> str:
    """Return the role column, or raise ``MissingRoleError`` when it is absent."""
    if column is None:
        raise MissingRoleError(f"the table has no {role} column")
    return column


def column_roles(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per role and 1-based rank with the column that plays it."""
    rows = resolve_roles(df.schema).as_rows()
    return spark.createDataFrame(rows, "role string, rank int, column_name string")


def select_by_name(df: DataFrame, keywords: Sequence[str], exact: bool = False,
                   limit: int | None = None) -> DataFrame:
    """Keep the columns whose names match the keywords."""
    return df.select(*[qcol(c) for c in columns_by_name(df.schema, keywords, exact, limit)])


def select_by_type(df: DataFrame, kind: str, limit: int | None = None) -> DataFrame:
    """Keep the numeric or string columns."""
    return df.select(*[qcol(c) for c in columns_by_type(df.schema, kind, limit)])
