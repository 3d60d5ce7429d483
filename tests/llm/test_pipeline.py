"""The insult and the email address in these tests are synthetic."""

import re

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from milepost.llm import plans
from tests.llm.support import generate_text, write_corpus
from tests.support import assert_same_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    question = generate_text(-1, 25)
    long_text = generate_text(-2, 6000)
    texts = {
        doc_id: generate_text(doc_id, 60) + " gronkhead" * (doc_id % 5 == 0)
        for doc_id in range(1000, 1200)
    }
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in texts]
    # The toxic document is filtered out before deduplication, so its clean near-duplicate is the one retained.
    texts |= {
        1: f"{long_text} gronkhead",
        2: long_text,
        3: long_text.upper(),
        4: f"{generate_text(4, 50)} {question}",
    }
    texts |= {5: "write to kim.lee@example.org today", 6: None, 7: "", None: "no id"}
    documents = [(*row, "aa", "web", None) for row in [*texts.items(), (5, texts[5])]]
    data_dir = write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=[(0, question)]
    )

    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert_same_rows(
        [row[:1] for row in rows],
        list(
            zip([2, 5, 6, None, *(doc_id for doc_id, _, toxic in labels if not toxic)])
        ),
    )
    tokenizer = SentencePieceProcessor(
        model_file=plans.resolve_tokenizer_path(plans.PIECE_MODEL)
    )
    decoded = {row.doc_id: tokenizer.decode(row.ids) for row in rows}
    assert re.fullmatch(
        r"write to (?!kim\.lee)[a-z]{3}\.[a-z]{3}@example\.org today", decoded.pop(5)
    )
    assert all(text == (texts[doc_id] or "") for doc_id, text in decoded.items())


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert result.columns[:2] == ["doc_id", "n_tokens"] and result.collect() == []
