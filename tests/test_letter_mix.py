"""Letters beyond A-Z in made-up review texts."""

import os

from reviewlens.operators.insights import letter_mix
from reviewlens.plans import reports


def test_letters_are_counted_by_code_point(spark):
    rows = [("a", 1, "Fine film"), ("b", 1, "Хороший"), ("c", 2, "caf\u00e9 e\u0301"), ("d", 2, " \u3000 "),
            ("e", None, "\U0001d400 12"), ("f", 3, "10/10 \U0001f600"), ("g", 3, None)]
    got = {r.id: (r.letters, r.non_ascii_letters, r.non_ascii_share, r.emptied, r.movie_share)
           for r in letter_mix(spark.createDataFrame(rows, "id string, movie_id long, text string")).collect()}
    assert got == {
        "a": (8, 0, 0.0, False, 7 / 15), "b": (7, 7, 1.0, True, 7 / 15), "c": (5, 1, 0.2, False, 0.2),
        "d": (0, 0, None, False, 0.2), "e": (1, 1, 1.0, True, None), "f": (0, 0, None, True, None),
        "g": (0, 0, None, False, None)}


def test_every_review_of_every_table_has_one_row(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/odd"
    mix = reports.review_language_mix(spark, data_dir)
    ids = sum(spark.read.parquet(f"{data_dir}/{name}.parquet").select("review_id").distinct().count()
              for name in ("reviews", "unlabeled_reviews", "foreign_reviews"))
    assert mix.count() == mix.select("origin", "review_id").distinct().count() == ids
