import pytest

import corpus_pipeline
from hazeline.llm import decontamination
from hazeline.llm.passages import STRIDE, LatentSpace
from tests.builders import create_df
from tests.comparing import assert_same_rows
from tests.llm.texts import documents, generate_words, sha256

FIRST, SECOND, THIRD, ITEM = (
    " ".join(generate_words(seed, size))
    for seed, size in enumerate([200, 200, 200, 30])
)
CLEAN_ROWS = [
    (1, FIRST, "en"),
    (4, SECOND, None),
    (None, "a", "en"),
    (9, "word " * 100_000, "en"),
]
REJECTED_ROWS = [
    (0, "12345 !!!", "en"),
    (2, None, "en"),
    (1, FIRST, "en"),
    (3, FIRST.replace(" ", "\n"), "en"),
    (5, f"{SECOND} and more", "en"),
    (6, f"{THIRD} {ITEM}", "en"),
]


@pytest.mark.parametrize(
    ("rows", "kept"),
    [(CLEAN_ROWS + REJECTED_ROWS, CLEAN_ROWS), ([], [])],
    ids=["odd rows", "no rows"],
)
def test_pipeline_drops_rejected_rows_and_tokenises_clean_rows(
    spark, tmp_path, rows, kept
):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, "item_id bigint, text string", [(0, ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    expected = [(doc_id, sha256(text), True) for doc_id, text, _ in kept]
    assert_same_rows(
        result_df.selectExpr("doc_id", "decoded_sha256", "n_tokens = size(token_ids)"),
        expected,
    )


def test_decontamination_fits_on_all_passages_of_large_corpus(
    spark, tmp_path, monkeypatch
):
    passage_counts = []

    def latent_space_spy(passages_df, *args):
        passage_counts.append(passages_df.count())
        return LatentSpace(passages_df, *args)

    monkeypatch.setattr(decontamination, "LatentSpace", latent_space_spy)
    docs_df = documents(
        spark,
        [" ".join(generate_words(("clean", n), 1001 * STRIDE)) for n in range(70)]
        + [ITEM],
    )
    create_df(spark, "item_id bigint, text string", [(0, ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    decontaminated_df = corpus_pipeline.keep_uncontaminated(
        spark, docs_df, str(tmp_path)
    )
    assert_same_rows(decontaminated_df.select("doc_id"), [(n,) for n in range(70)])
    assert passage_counts == [70 * 1000 + 2]
