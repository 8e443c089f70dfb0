"""Training windows built for a subset of stages."""

import pytest

from ledgercast.book import Book
from ledgercast.plans.training import csr_windows, revenue_windows


@pytest.mark.parametrize("cut", [csr_windows, revenue_windows])
def test_stage_subset_has_same_features_and_labels_as_full_build(
    spark, small_book, cut
):
    book = Book(spark, small_book)
    all_stage_rows = cut(book).rows.collect()
    for stages in (["tune"], ["tune", "refit"], ["score"]):
        expected = sorted(repr(row) for row in all_stage_rows if row.stage in stages)
        assert (
            expected
            and sorted(map(repr, cut(book, stages=stages).rows.collect())) == expected
        )
