"""Sets over a small, fixed list of labels, encoded as integer bitmasks."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, as_column, reused, sum_of


class LabelSet:
    """Bitmask encoding with one bit per label.

    This lets `bit_or` union sets in a hash aggregate without collecting arrays.
    """

    def __init__(self, *labels: str):
        self._labels = labels

    def __iter__(self) -> Iterator[str]:
        return iter(self._labels)

    def bits(self, *labels: str) -> int:
        """Return the bitmask for the given labels as a Python int."""
        return sum(1 << self._labels.index(label) for label in labels)

    @reused
    def only(self, label: ColumnOrName) -> Column:
        """Encode a label column as a single-bit mask, or null if the label is null."""
        masks = F.lit([self.bits(name) for name in self])
        return F.try_element_at(
            F.map_from_arrays(F.lit(list(self)), masks), as_column(label)
        )

    def where(self, predicate: Callable[[str], Column]) -> Column:
        """Return the bitmask of the labels that satisfy the predicate."""
        return sum_of(
            F.when(predicate(label), self.bits(label)).otherwise(0) for label in self
        )

    @reused
    def has(self, mask: ColumnOrName, label: str) -> Column:
        return labels_overlap(mask, F.lit(self.bits(label)))

    @reused
    def members(self, mask: ColumnOrName) -> Column:
        """Decode a bitmask into an array of labels."""
        labels_by_mask = [
            [label for label in self if bits & self.bits(label)]
            for bits in range(self.bits(*self) + 1)
        ]
        return F.get(F.lit(labels_by_mask), as_column(mask))


def labels_overlap(left_mask: ColumnOrName, right_mask: ColumnOrName) -> Column:
    """Check whether two bitmasks share at least one label."""
    return as_column(left_mask).bitwiseAND(as_column(right_mask)) != 0
