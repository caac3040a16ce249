"""Subtotal levels: grouping sets that support rankings and sketches as well as sums."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import first_match

GROUPING_MASK_COL = "total_mask"
ALL = "all"


@dataclass(frozen=True)
class Levels:
    """Grouping sets over `attributes`.

    Each level is identified by a bitmask with one bit per attribute, set when that attribute is
    rolled up. The last attribute has the lowest bit, as in SQL's `grouping_id`.
    """

    attributes: tuple[str, ...]
    masks: tuple[int, ...] = (0,)

    @classmethod
    def of(
        cls, attributes: Sequence[str], grouping_sets: Iterable[Sequence[str]]
    ) -> Levels:
        """Build one level for each distinct grouping set."""
        base = cls(tuple(attributes))
        full_mask = (1 << len(attributes)) - 1
        masks = (full_mask - sum(map(base.bit, set(level))) for level in grouping_sets)
        return cls(base.attributes, tuple(dict.fromkeys(masks)))

    @classmethod
    def rollup(cls, *attributes: str, within: Sequence[str] = ()) -> Levels:
        """Build a level for every prefix of `attributes`. `within` is never rolled up."""
        groupings = (
            [*within, *attributes[:size]] for size in range(len(attributes) + 1)
        )
        return cls.of([*within, *attributes], groupings)

    @classmethod
    def cube(cls, *attributes: str, within: Sequence[str] = ()) -> Levels:
        """Build a level for every subset of `attributes`. `within` is never rolled up."""
        sizes = range(len(attributes) + 1)
        groupings = (
            [*within, *cols]
            for size in sizes
            for cols in combinations(attributes, size)
        )
        return cls.of([*within, *attributes], groupings)

    def bit(self, attribute: str) -> int:
        return 1 << (len(self.attributes) - 1 - self.attributes.index(attribute))

    def keeps(self, attribute: str) -> Column:
        """Return a predicate that is true for rows whose level groups by `attribute`."""
        return F.expr(self._keeps(attribute))

    def spread(self, df: DataFrame) -> DataFrame:
        """Explode each row once per level, setting `total_mask` and nulling rolled-up columns."""
        columns = [
            (
                f"if({self._keeps(name)}, {name}, NULL) AS {name}"
                if name in self.attributes
                else name
            )
            for name in df.columns
        ]
        masks = ", ".join(map(str, self.masks))
        return df.selectExpr(
            "*", f"explode(array({masks})) AS {GROUPING_MASK_COL}"
        ).selectExpr(GROUPING_MASK_COL, *columns)

    def label(
        self,
        labels: Mapping[str, str],
        output_cols: tuple[str, str],
        total_label: str = ALL,
    ) -> dict[str, Column]:
        """Return two columns: the label of the attribute a row is grouped by, and its value.

        Rows grouped by none of the labelled attributes get `total_label` and the value "all".
        """
        cases = [
            (self._keeps(attribute), name, attribute)
            for name, attribute in labels.items()
        ]
        name = first_match(((cond, name) for cond, name, _ in cases), total_label)
        value = first_match(
            ((cond, F.expr(f"string({attr})")) for cond, _, attr in cases), ALL
        )
        return dict(zip(output_cols, (name, value)))

    def _keeps(self, attribute: str) -> str:
        return f"({GROUPING_MASK_COL} & {self.bit(attribute)}) = 0"


def add_overall_group(df: DataFrame, code_col: str) -> DataFrame:
    """Duplicate each row under the code "all", which cannot collide with uppercase source codes."""
    return df.withColumn(code_col, F.explode(F.array(code_col, F.lit(ALL))))
