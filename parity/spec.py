"""Comparison definitions and the rules that govern how values are compared.

A definition names two sources, the key that aligns their rows, the columns left
out of the comparison, the comparison rules and the evidence cap.  Every field is
checked when the object is built, so a definition that exists is a valid one.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from decimal import Decimal

# Names of comparisons and run ids: letters, digits, underscore, dot and hyphen.
NAME_PATTERN = r"[A-Za-z0-9_.-]+"
_NAME_RE = re.compile(NAME_PATTERN)

DEFAULT_DETAIL_ROW_LIMIT = 500_000


def check_name(value: str, what: str = "name") -> str:
    """Return ``value`` if it is a safe comparison name or run id, else raise.

    Names become folder names, so ``.`` and ``..`` are rejected as well.
    """
    if not isinstance(value, str) or not _NAME_RE.fullmatch(value) or value in (".", ".."):
        raise ValueError(f"invalid {what} {value!r}: must fully match {NAME_PATTERN} and not be '.' or '..'")
    return value


def _non_blank(value, what: str) -> str:
    if not isinstance(value, str) or not value.strip():
        raise ValueError(f"{what} must be a non-blank string, got {value!r}")
    return value


def _column_list(values, what: str) -> tuple[str, ...]:
    if values is None:
        return ()
    if isinstance(values, str):
        raise TypeError(f"{what} must be a list of column names, not a single string {values!r}")
    return tuple(_non_blank(v, f"{what} entry") for v in values)


@dataclass(frozen=True)
class Rules:
    """How compared values are normalised before they are tested for equality.

    ``trim_strings`` strips blanks from both ends of text, ``case_sensitive=False``
    lower-cases text, and ``numeric_tolerance`` lets numbers differ by at most that
    absolute amount.  Rules never apply to key columns.
    """

    trim_strings: bool = True
    case_sensitive: bool = True
    numeric_tolerance: float | Decimal | None = None

    def __post_init__(self):
        if not isinstance(self.trim_strings, bool) or not isinstance(self.case_sensitive, bool):
            raise TypeError("trim_strings and case_sensitive must be booleans")
        t = self.numeric_tolerance
        if t is not None:
            if isinstance(t, bool) or not isinstance(t, (int, float, Decimal)):
                raise TypeError(f"numeric_tolerance must be a number, got {t!r}")
            if not math.isfinite(float(t)) or t < 0:
                raise ValueError(f"numeric_tolerance must be finite and at least 0, got {t!r}")

    @property
    def tolerance_decimal(self) -> Decimal | None:
        """The tolerance as an exact decimal, as written (0.0001 stays 0.0001)."""
        t = self.numeric_tolerance
        if t is None:
            return None
        return t if isinstance(t, Decimal) else Decimal(repr(float(t)))


@dataclass(frozen=True)
class SourceRef:
    """A table on a named connection. The connection is an identifier, never a secret."""

    connection: str
    schema: str
    table: str

    def __post_init__(self):
        _non_blank(self.connection, "connection")
        _non_blank(self.schema, "schema")
        _non_blank(self.table, "table")

    @property
    def qualified(self) -> str:
        return f"{self.schema}.{self.table}"


@dataclass(frozen=True)
class Definition:
    """A named comparison of two sources."""

    name: str
    left: SourceRef
    right: SourceRef
    primary_key: tuple[str, ...] = ()
    exclude_columns: tuple[str, ...] = ()
    description: str = ""
    rules: Rules = field(default_factory=Rules)
    detail_row_limit: int = DEFAULT_DETAIL_ROW_LIMIT

    def __post_init__(self):
        check_name(self.name, "comparison name")
        object.__setattr__(self, "primary_key", _column_list(self.primary_key, "primary_key"))
        object.__setattr__(self, "exclude_columns", _column_list(self.exclude_columns, "exclude_columns"))
        if self.description is None:
            object.__setattr__(self, "description", "")
        limit = self.detail_row_limit
        if isinstance(limit, bool) or not isinstance(limit, int) or limit < 1:
            raise ValueError(f"detail_row_limit must be an integer of at least 1, got {limit!r}")

    def with_key(self, key) -> "Definition":
        return Definition(
            name=self.name,
            left=self.left,
            right=self.right,
            primary_key=tuple(key),
            exclude_columns=self.exclude_columns,
            description=self.description,
            rules=self.rules,
            detail_row_limit=self.detail_row_limit,
        )

    @classmethod
    def from_row(cls, row) -> "Definition":
        """Build a definition from a registry row (a ``Row`` or mapping); nulls mean defaults."""
        d = row.asDict(recursive=True) if hasattr(row, "asDict") else dict(row)
        tolerance = d.get("numeric_tolerance")
        limit = d.get("detail_row_limit")
        return cls(
            name=d["name"],
            left=SourceRef(d["left_connection"], d["left_schema"], d["left_table"]),
            right=SourceRef(d["right_connection"], d["right_schema"], d["right_table"]),
            primary_key=tuple(d.get("primary_key") or ()),
            exclude_columns=tuple(d.get("exclude_columns") or ()),
            description=d.get("description") or "",
            rules=Rules(
                trim_strings=True if d.get("trim_strings") is None else bool(d["trim_strings"]),
                case_sensitive=True if d.get("case_sensitive") is None else bool(d["case_sensitive"]),
                numeric_tolerance=None if tolerance is None else float(tolerance),
            ),
            detail_row_limit=DEFAULT_DETAIL_ROW_LIMIT if limit is None else int(limit),
        )
