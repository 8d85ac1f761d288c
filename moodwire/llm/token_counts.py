"""Compute exact token counts in a single scan with no shuffle."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from moodwire.llm.encoding import BATCH_BYTES, encoder_for
from moodwire.llm.tasks import map_text_batches


def token_count(
    text: Column | str, tokenizer: str, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Return the token count of the full text, excluding BOS, EOS and padding tokens; 0 for null or empty text.

    ``tokenizer`` is the path to a ``.json`` file for the tokenizers library or a ``.model`` file for sentencepiece,
    and must exist on every executor. Texts are encoded in batches of ``batch_bytes``, with longer texts split across
    batches at safe boundaries. Only the counts are returned to Spark.
    """

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(encoder_for(tokenizer, batch_bytes).count(texts))

    return map_text_batches(text, count_tokens, "bigint")


def with_token_counts(
    docs: DataFrame, tokenizer: str, limit: int = 512, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    Null text is treated as empty, duplicate rows are counted separately, and empty input produces no rows. Existing
    columns with any of these names are replaced.
    """
    count_cols = {
        "n_bytes": coalesce(octet_length("text"), lit(0)).cast("bigint"),
        "n_tokens": token_count("text", tokenizer, batch_bytes),
    }
    return docs.withColumns(count_cols).withColumn(
        "over_limit", col("n_tokens") > limit
    )
