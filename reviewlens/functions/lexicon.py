"""A fixed sentiment word list for rule-based stand-in scores.

The stand-in score lets every metric be checked against an exact
recomputation without training a model first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import count_in

# Words counted as positive and as negative evidence by the lexicon score.
POSITIVE_WORDS = ("great", "best", "excellent", "wonderful", "love", "loved", "brilliant", "perfect")
NEGATIVE_WORDS = ("bad", "worst", "waste", "boring", "awful", "terrible", "poor", "stupid")


def lexicon_score(words: Column) -> Column:
    """(p + 1) / (p + n + 2) from positive and negative word occurrences."""
    p = count_in(words, POSITIVE_WORDS)
    n = count_in(words, NEGATIVE_WORDS)
    return (p + F.lit(1.0)) / (p + n + F.lit(2.0))
