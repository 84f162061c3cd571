"""Tables written between steps can be removed once nothing reads them."""

import os

import pytest

from soclake.llm.staging import discard, staged


def test_discard_removes_only_the_given_table(spark):
    kept, gone = staged(spark.range(5), "numbers"), staged(spark.range(7).distinct(), "numbers")
    folder = os.path.dirname(gone.inputFiles()[0]).removeprefix("file://")
    discard(gone)
    assert not os.path.exists(folder)
    assert kept.count() == 5


def test_discard_refuses_tables_it_did_not_write(spark):
    with pytest.raises(KeyError):
        discard(spark.range(1))
