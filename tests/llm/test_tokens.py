import os

from orderlake.llm.tokens import length_histogram, run_token_counts, token_lengths


def test_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 3, 3, 7, 12]
    rows = length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    assert {r.n_tokens for r in rows} == set(lengths)
    for r in rows:
        longer = [n for n in lengths if n >= r.n_tokens]
        assert (r.docs, r.docs_from, r.tokens_from) == (lengths.count(r.n_tokens), len(longer), sum(longer))
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)


def test_lengths_equal_a_second_tokenizer_library(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    other = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    other.encode_special_tokens = True
    # Made-up texts, among them names of special tokens, other scripts and very long runs.
    texts = [None, "", " ", "it's 12 o'clock\n\n  now", "a <|endoftext|> b", "\x1c\x1d x", "漢字 кот 🙂", "ab" * 60000, "x" + " " * 150000 + "y", "x" + "\n" * 150000, " \t" * 70000 + "z  " + " " * 100000]
    rows = spark.createDataFrame([(t, "kept out") for t in texts], "text string, n_tokens string").coalesce(1)
    got = [r.n_tokens for r in token_lengths(rows, f"{folder}/byte_bpe_50k.tiktoken").collect()]
    assert got == [len(other.encode(t or "", add_special_tokens=False)) for t in texts]


def test_a_million_spaces_and_no_documents(spark, scratch):
    folder = f"{scratch}/long_space"
    spark.createDataFrame([("a" + " " * 2000000 + "b",)], "text string").write.parquet(f"{folder}/documents.parquet")
    assert [r.docs for r in run_token_counts(spark, folder).collect()] == [1]
    spark.createDataFrame([], "text string").write.parquet(f"{folder}/none/documents.parquet")
    assert run_token_counts(spark, f"{folder}/none").count() == 0
