"""Weight the words in role titles by how informative they are.

No stop words are removed, and word order is ignored. A word whose employees are concentrated in one role, such as
CUSTODIAN, gets a higher weight than one spread across many roles, such as OF, II or NORTH.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrain.functions.roles import role_words
from paygrain.operators.joins import lookup_join
from paygrain.operators.staging import stage_to_parquet

# Employee count at which a word's weight is shrunk by half.
SHRINKAGE_HOLDERS = 10


def weighted_words(role_counts: DataFrame) -> DataFrame:
    """Map (role_base, holders) rows to (role_base, words), with (weight, word) structs in descending weight order."""
    words = stage_to_parquet(
        role_counts.select(
            "role_base",
            "holders",
            F.explode(role_words(F.col("role_base"))).alias("word"),
        )
    )
    weight = (F.max("holders") + 1) / (F.sum("holders") + SHRINKAGE_HOLDERS)
    weighted_df = lookup_join(
        words, words.groupBy("word").agg(weight.alias("weight")), ["word"]
    )
    words_by_weight = F.sort_array(
        F.collect_list(F.struct("weight", "word")), asc=False
    )
    return stage_to_parquet(
        weighted_df.groupBy("role_base").agg(words_by_weight.alias("words"))
    )
