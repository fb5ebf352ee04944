"""The element table as a small, size-checked lookup.

The element table is fixed by the periodic table (at most a couple of
hundred rows), so it is safe to hold on the driver and ship to every task
as a literal map.  Expressions built from it stay row-local and need no
join or shuffle over the large tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ELEMENTS = 256


@dataclass(frozen=True)
class ElementLookup:
    """Element properties keyed by symbol."""

    rows: tuple

    @classmethod
    def from_table(cls, elements: DataFrame) -> "ElementLookup":
        small = elements.select(
            "symbol", "atomic_mass", "monoisotopic_mass", "electronegativity",
            "atomic_radius", "valences").limit(MAX_ELEMENTS + 1).collect()
        if len(small) > MAX_ELEMENTS:
            raise ValueError(f"element table has more than {MAX_ELEMENTS} rows")
        return cls(tuple(r.asDict() for r in small if r["symbol"] is not None))

    def symbols(self) -> list[str]:
        return [r["symbol"] for r in self.rows]

    def property_map(self, prop: str) -> Column:
        """Literal map symbol -> property (missing values stay null)."""
        pairs = []
        for r in self.rows:
            value = r[prop]
            if isinstance(value, float) and value != value:
                value = None
            pairs.extend([F.lit(r["symbol"]), F.lit(value).cast("double")])
        if not pairs:
            return F.create_map().cast("map<string,double>")
        return F.create_map(*pairs)

    def valence_map(self) -> Column:
        pairs = []
        for r in self.rows:
            if r["valences"] is not None:
                pairs.extend([F.lit(r["symbol"]),
                              F.array(*[F.lit(int(v)) for v in r["valences"]]).cast("array<bigint>")])
        if not pairs:
            return F.create_map().cast("map<string,array<bigint>>")
        return F.create_map(*pairs)

    def symbol_set(self) -> Column:
        return F.array(*[F.lit(s) for s in self.symbols()])
