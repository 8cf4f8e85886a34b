import os
from collections import Counter
from functools import partial

from tokenizers import Tokenizer

import corpus_pipeline
from marquee.llm.queries import WORD_BPE_FILE
from marquee.session import map_concurrently
from tests.llm.support import make_corpus, edge_case_rows, generate_text
from tests.support.compare import index_by_key, collect_rows

OTHER_SYLLABLES = "zür ö ch ng wy"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, monkeypatch):
    clean_rows = [(n, generate_text(n, 200), "aa", f"source{n % 3}") for n in range(30)]
    clean_rows += [
        (n, generate_text(n, 200, OTHER_SYLLABLES), "bb", f"source{n % 3}")
        for n in range(30, 60)
    ]
    # The password is a dummy test value.
    dirty_rows = [
        (60, "123 456 !!!", "aa", "source0"),
        (
            61,
            f"{generate_text(61, 100)} {generate_text(61, 100, OTHER_SYLLABLES)}",
            None,
            "source0",
        ),
        (62, generate_text(0, 200), "aa", "source0"),
        (63, f"{generate_text(1, 200)} kalo", "aa", "source0"),
        (64, f"{generate_text(64, 200)} password=hunter22 kalo", "aa", "source0"),
    ]
    make_corpus(spark, clean_rows + dirty_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    stage_inputs = []

    def capture_input_and_run(stage, session, docs_df, data_dir):
        assert (
            docs_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            and docs_df.inputFiles()
        )
        stage_inputs.append(collect_rows(docs_df))
        return stage(session, docs_df, data_dir)

    stages = [
        (name, partial(capture_input_and_run, stage))
        for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    _, filtered, deduplicated, redacted, mixed = stage_inputs

    assert set(index_by_key(filtered, "doc_id")) == {*range(60), 62, 63, 64}
    assert set(index_by_key(deduplicated, "doc_id")) == {*range(60), 64}
    texts = index_by_key(redacted, "doc_id", "text")
    assert texts == {row[0]: row[1] for row in clean_rows} | {
        64: f"{generate_text(64, 200)} [REDACTED] kalo"
    }
    assert all(
        row["n_chars"] == len(row["text"]) and row["text"] == texts[row["doc_id"]]
        for row in mixed
    )
    assert Counter(row["source"] for row in mixed) == {
        "source0": 42,
        "source1": 33,
        "source2": 17,
    }
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE_FILE)
    )
    expected = sorted(
        (
            row["doc_id"],
            reference_tokenizer.encode(row["text"], add_special_tokens=False).ids,
        )
        for row in mixed
    )
    assert sorted((row["doc_id"], row["token_ids"]) for row in encoded) == expected


def collect_stage_results(spark, docs_df) -> list[list[dict]]:
    return map_concurrently(
        spark,
        lambda stage: collect_rows(stage[1](spark, docs_df, "")),
        corpus_pipeline.STAGES,
    )


def test_every_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, odd_docs
):
    filtered, deduplicated, redacted, mixed, encoded = collect_stage_results(
        spark, odd_docs
    )
    assert list(map(len, (filtered, deduplicated, redacted, encoded))) == [
        8,
        10,
        len(edge_case_rows()),
        len(edge_case_rows()),
    ]
    assert 12 < len(mixed) <= 16
    input_rows = collect_rows(odd_docs)
    assert all(row in input_rows for row in filtered + deduplicated + redacted + mixed)


def test_every_stage_handles_empty_input(spark, no_docs):
    assert collect_stage_results(spark, no_docs) == [[]] * 5


def test_language_filter_on_unlabeled_corpus_drops_only_texts_without_letters(spark):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, make_corpus(spark, [(1, "kalo"), (2, "12"), (3, None)]), ""
    )
    assert list(index_by_key(filtered_df, "doc_id")) == [1]
