import random
from hashlib import sha256

import corpus_pipeline
from tallywatch.llm.byte_bpe import read_ranks
from tallywatch.llm.queries import BYTE_RANKS, tokenizer_file
from tallywatch.sources.scratch import materialize
from tests.llm.corpus import documents, make_documents_from_texts, with_clashing_columns
from tests.llm.test_byte_bpe import make_reference_encoder

COPYRIGHT_NOTICE = "All rights reserved."


def random_sentence(rng: random.Random) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    clean_texts = {n: random_sentence(rng) for n in range(60)}
    rows = [
        (n, f"{text}\n{COPYRIGHT_NOTICE}", "en", f"site{n % 12}")
        for n, text in clean_texts.items()
    ]
    rows += [
        (100, None, None, None),
        (101, "123 456"),
        (102, COPYRIGHT_NOTICE),
        rows[5],
    ]
    rows += [(103, f"{clean_texts[7]} more", None, None), (None, clean_texts[8])]
    docs = with_clashing_columns(documents(spark, rows))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
    language_filtered, without_boilerplate, deduplicated, mixed, tokenized = results

    assert all(
        result[0].__fields__ == corpus_pipeline.DOCUMENT_COLUMNS
        for result in results[:-1]
    )
    assert {row.doc_id for row in language_filtered} == {*clean_texts, 102, 103, None}
    assert {row.doc_id for row in without_boilerplate} == {*clean_texts, 103, None}
    assert sorted((row.doc_id, row.text, row.n_chars) for row in deduplicated) == [
        (n, text, len(text)) for n, text in clean_texts.items()
    ]
    assert set(mixed) < set(deduplicated) and len(mixed) > len(set(mixed))
    encode = make_reference_encoder(read_ranks(tokenizer_file(BYTE_RANKS)))
    assert sorted((row.doc_id, row.token_ids) for row in tokenized) == sorted(
        (row.doc_id, encode(row.text)) for row in mixed
    )


def test_tokenize_stage_round_trips_text(spark):
    texts = ["plain words", "Größe 日本語 🙂\n", "long " * 3_000, "", None]
    rows = corpus_pipeline.tokenize(
        spark, make_documents_from_texts(spark, texts), "unused"
    ).collect()
    assert {row.doc_id: row.decoded_sha256 for row in rows} == {
        n: sha256((text or "").encode()).hexdigest() for n, text in enumerate(texts)
    }


def test_tokenize_stage_uses_one_python_worker_per_task(spark, capsys):
    corpus_pipeline.tokenize(
        spark, materialize(make_documents_from_texts(spark, ["word"])), "unused"
    ).explain()
    assert capsys.readouterr().out.count("EvalPython") == 1


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents_from_texts(spark, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result.columns and result.collect() == []
