"""Tests for candidate pair generation in the similarity join, using synthetic titles."""

from random import Random

import pytest

from shelfspark.operators import similarity
from tests import test_title_search
from tests.support import make_df


@pytest.mark.parametrize(("direct_rivals", "letters_per_edit"), [(0, 16), (1000, 4)])
def test_join_finds_all_pairs_in_large_and_small_blocks(
    spark, monkeypatch, direct_rivals, letters_per_edit
):
    monkeypatch.setattr(similarity, "MOST_DIRECT_RIVALS", direct_rivals)
    test_title_search.test_the_join_finds_exactly_the_close_pairs(
        spark, letters_per_edit
    )


def test_candidate_count_is_bounded_for_small_syllable_vocabulary(spark):
    rng = Random(1)
    syllables = [a + b for a in "bdkl" for b in "aeiou"]
    rows = [{"title": "".join(rng.choices(syllables, k=10))} for _ in range(2000)]
    titles = make_df(spark, "title string", rows)
    texts = similarity.distinct_texts(titles, titles, "title", [], letters_per_edit=16)
    assert 2000 <= similarity.candidate_pairs(texts).count() < 5 * 2000
