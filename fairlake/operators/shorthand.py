"""Dictionary encoding of frequent strings to reduce shuffle size in joins and aggregations."""

import itertools
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, try_element_at, when

from fairlake.functions.literals import constant

# Number of rows sampled to detect frequent strings, regardless of table size.
PREVIEW_ROWS = 5000
# The dictionary is inlined in the query, so limit the codes per column and the string length.
MAX_CODES = 100
MAX_TEXT_LENGTH = 100


class DictionaryEncoder:
    """Encodes the frequent values of string ``columns`` as short codes.

    Each frequent value is swapped with its code; all others, including null, are unchanged. The
    mapping is one-to-one, even for values that look like codes. The sampled rows only determine
    which values are encoded and never affect grouping results.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        candidate_exprs = (
            when(length(name) <= MAX_TEXT_LENGTH, col(name)) for name in columns
        )
        sample_rows = df.select(*candidate_exprs).toDF(*columns).head(PREVIEW_ROWS)
        # Fixed-width codes give all rows the same layout, which compresses well.
        codes = (f"{number:03}" for number in itertools.count())
        mappings = {
            name: _swaps((row[name] for row in sample_rows), codes) for name in columns
        }
        self._columns = columns
        self._swaps = constant(mappings, "map<string,map<string,string>>")

    def shorten(self, df: DataFrame) -> DataFrame:
        """Replace frequent values with their codes. This preserves grouping but not sort order."""
        return df.withColumns(
            {name: self.swap(lit(name), col(name)) for name in self._columns}
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Decode the columns by reapplying the mapping, which is its own inverse."""
        return self.shorten(df)

    def swap(self, column_name: Column, value: Column) -> Column:
        """Map a value in the named column to its code, or a code back to its value."""
        return coalesce(try_element_at(self._swaps[column_name], value), value)


def _swaps(values: Iterable[str | None], codes: Iterator[str]) -> dict[str, str]:
    """Map the most frequent ``values`` to codes and back, skipping codes that collide with them."""
    counts = Counter(value for value in values if value)
    frequent_values = [
        value for value, count in counts.most_common(MAX_CODES) if count > 1
    ]
    value_to_code = dict(
        zip(frequent_values, (code for code in codes if code not in frequent_values))
    )
    return value_to_code | {code: value for value, code in value_to_code.items()}
