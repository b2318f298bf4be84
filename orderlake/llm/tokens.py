"""Token counts for every context limit from one exact length histogram."""

from __future__ import annotations

import base64
import os
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Texts encoded at once; their tokens are dropped before the next ones.
BATCH_TEXTS = 32
#: How byte-level BPE vocabularies cut a text before they join bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for the look-ahead of the pattern, which fails from a million characters.
_LONG_SPACE = re.compile(r"[^\S\x1C-\x1F]{100000,}")


class TokenCounter:
    """Counts the tokens of texts under a byte-level BPE vocabulary; special tokens are ordinary text."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN) -> None:
        import tiktoken

        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=vocabulary, special_tokens={})

    def count(self, text: str) -> int:
        total = begin = 0
        for space in _LONG_SPACE.finditer(text) if len(text) >= 100000 else ():
            # The last white space before a word belongs to what follows, as in the pattern.
            end = space.end() - (space.end() < len(text))
            total += len(self.encoding.encode_ordinary(text[begin : space.start()])) + len(self.encoding._encode_single_piece(text[space.start() : end]))
            begin = end
        return total + len(self.encoding.encode_ordinary(text[begin:]))


def token_lengths(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """(n_tokens) of every row; null texts are empty.

    ``tokenizer`` is a file of byte-level BPE ranks, a base64 token and its rank
    on each line, read once by the Spark driver.
    """
    ranks = Path(tokenizer).read_bytes()
    loaded: dict[str, TokenCounter] = {}

    def count(column: pa.Array) -> pa.Array:
        if "it" not in loaded:
            loaded["it"] = TokenCounter(ranks)
        out: list[int] = []
        for start in range(0, len(column), BATCH_TEXTS):
            out += [loaded["it"].count(x or "") for x in column.slice(start, BATCH_TEXTS).to_pylist()]
        return pa.array(out, pa.int64())

    return docs.select(F.arrow_udf(count, "long")(F.col(text)).alias("n_tokens"))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs, with sums over all lengths from it up.

    n_tokens, docs, docs_from and tokens_from (documents at least that long and
    their tokens), share_from (of all documents, for quantiles) and
    truncated_tokens (all tokens when texts are cut to ``n_tokens``). Null and
    empty texts have length 0; no rows give no rows. The sums run in one task
    over one row for each length, not each document.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("docs"))
    up = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    every = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("docs")
    sums = counts.select("*", F.sum("docs").over(up).alias("docs_from"), F.sum(tokens).over(up).alias("tokens_from"), F.sum("docs").over(every).alias("_docs"), F.sum(tokens).over(every).alias("_tokens"))
    cut = F.col("_tokens") - F.col("tokens_from") + F.col("docs_from") * F.col("n_tokens")
    return sums.select("n_tokens", "docs", "docs_from", "tokens_from", (F.col("docs_from") / F.col("_docs")).alias("share_from"), cut.alias("truncated_tokens"))


def run_token_counts(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Length histogram of all documents under one tokenizer, by default the English one in the folder ``TOKENIZER_DIR`` names."""
    tokenizer = tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return length_histogram(token_lengths(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer))
