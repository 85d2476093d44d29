"""Request parameters of the reports: time range, network and station type.

Parameters are validated before any data is read. A date equal to
`NOT_GIVEN` leaves its bound at the default (as_of minus the look-back for
the start, as_of for the end); each bound is chosen separately.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

NOT_GIVEN = "1800-01-01"
ALL_TYPES = "X"
ALL_NETWORKS = 0
LOOK_BACK = timedelta(days=7)

_DATE_TEXT = re.compile(r"^[\w\s\-]+$")
_TYPE_TEXT = re.compile(r"^(?:[^\W_]|\s)+$")


def _utc(value: datetime) -> datetime:
    return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value.astimezone(timezone.utc)


def _parse_date(name: str, text: str) -> datetime:
    if not isinstance(text, str) or not _DATE_TEXT.match(text):
        raise ValueError(f"parameter {name}={text!r}: only letters, digits, white space and '-' are allowed")
    stripped = text.strip()
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H", "%Y%m%d"):
        try:
            return datetime.strptime(stripped, fmt).replace(tzinfo=timezone.utc)
        except ValueError:
            continue
    raise ValueError(f"parameter {name}={text!r} is not a date")


@dataclass(frozen=True)
class ReportParams:
    """Validated request: closed time window [lo, hi], network id (0 = all), station type ('X' = any)."""

    as_of: datetime
    timestart: str = NOT_GIVEN
    timeend: str = NOT_GIVEN
    red_id: int = ALL_NETWORKS
    tipo: str = ALL_TYPES
    look_back: timedelta = field(default=LOOK_BACK)

    def __post_init__(self):
        object.__setattr__(self, "as_of", _utc(self.as_of))
        _parse_date("timestart", self.timestart)
        _parse_date("timeend", self.timeend)
        red = self.red_id
        if isinstance(red, bool) or not isinstance(red, int):
            if isinstance(red, str) and re.fullmatch(r"\s*-?\d+\s*", red):
                object.__setattr__(self, "red_id", int(red))
            else:
                raise ValueError(f"parameter redId={red!r} must be an integer")
        if not isinstance(self.tipo, str) or not _TYPE_TEXT.match(self.tipo):
            raise ValueError(f"parameter tipo={self.tipo!r}: only letters, digits and white space are allowed")

    @property
    def lo(self) -> datetime:
        if self.timestart == NOT_GIVEN:
            return self.as_of - self.look_back
        return _parse_date("timestart", self.timestart)

    @property
    def hi(self) -> datetime:
        if self.timeend == NOT_GIVEN:
            return self.as_of
        return _parse_date("timeend", self.timeend)

    @property
    def all_networks(self) -> bool:
        return self.red_id == ALL_NETWORKS

    @property
    def all_types(self) -> bool:
        return self.tipo == ALL_TYPES
