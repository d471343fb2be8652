"""Feed layout: separator, field count, record key and partition key positions.

A ``FeedSpec`` describes one delimited feed. The call-record defaults below are the
layout of the switch feeds: 25 pipe-separated fields, a record key made of thirteen
identity fields and a partition key made of the call date and call time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Zero-based positions of the fields that identify a call record (the record key).
CDR_KEY_FIELDS = (4, 5, 6, 7, 8, 9, 10, 11, 14, 17, 18, 19, 24)
# Zero-based positions of the partition key fields: call date (yyyyMMdd) and call time (HHmmss).
CDR_PART_FIELDS = (3, 4)
CDR_N_FIELDS = 25
CDR_SEP = "|"
# Number of leading partition-key characters that name the day partition (yyyyMMdd).
CDR_DAY_WIDTH = 8
# Folder name of the legacy two-level store layout.
LEGACY_STORE_ROOT = "cdrstore"


def field_name(i: int) -> str:
    """Positional column name of field ``i`` (zero-based), as a headerless CSV read names it."""
    return f"_c{i}"


@dataclass(frozen=True)
class FeedSpec:
    """How to split, key and partition one delimited feed."""

    sep: str = CDR_SEP
    n_fields: int = CDR_N_FIELDS
    key_fields: tuple[int, ...] = CDR_KEY_FIELDS
    part_fields: tuple[int, ...] = CDR_PART_FIELDS
    day_width: int = CDR_DAY_WIDTH
    part_patterns: tuple[str, ...] = field(default=("yyyyMMdd", "HHmmss"))

    @property
    def columns(self) -> list[str]:
        return [field_name(i) for i in range(self.n_fields)]

    @property
    def key_columns(self) -> list[str]:
        return [field_name(i) for i in self.key_fields]

    @property
    def part_columns(self) -> list[str]:
        return [field_name(i) for i in self.part_fields]

    @classmethod
    def from_config(cls, sep: str, n_fields: int, key_fields: str, part_fields: str) -> "FeedSpec":
        """Builds a spec from the text form of a feed configuration row.

        ``key_fields`` is ``'4|5|6'``; ``part_fields`` is ``'3:yyyyMMdd|4:HHmmss'`` (position, then
        the declared pattern, which is kept for documentation only: keys are never parsed).
        """
        keys = tuple(int(p) for p in key_fields.split("|") if p.strip())
        parts = []
        patterns = []
        for item in part_fields.split("|"):
            pos, _, pattern = item.partition(":")
            parts.append(int(pos))
            patterns.append(pattern)
        return cls(sep=sep, n_fields=int(n_fields), key_fields=keys, part_fields=tuple(parts),
                   part_patterns=tuple(patterns))


CDR_SPEC = FeedSpec()
