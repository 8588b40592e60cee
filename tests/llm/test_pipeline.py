from collections import defaultdict

import numpy as np
import tokenizers

import corpus_pipeline
from tests.llm.support import make_corpus, apply_random_edits, random_text, random_words
from tests.support import rows
from touchline.llm.queries import BYTE_TOKENIZER, EOS_TOKEN_ID
from touchline.llm.tokenization import get_tokenizer_path


def test_each_stage_applies_to_previous_stage_output(spark, output):
    clean_texts = [random_text(seed, 300) for seed in range(20)]
    benchmark_text = random_text("benchmark", 30)
    words = random_words("copied", 52)
    dirty_texts = [
        random_text("junk", 300).replace(" ", "||| "),
        # The lowest id in this cluster is dropped as too short, so deduplication keeps the next one.
        *(" ".join(variant) for variant in (words[:49], words, words)),
        " ".join(apply_random_edits(clean_texts[0].split(), 1, 3)),
        f"{random_text('before', 100)} {benchmark_text.upper()}",
        # This password is fake.
        f"{random_text('secret', 100)} password=q7Zr41xLm",
    ]
    make_corpus(clean_texts + dirty_texts, source=["a"] * 27).write.parquet(
        f"{output}/documents.parquet"
    )
    spark.range(15).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    ).write.parquet(f"{output}/labels.parquet")
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{output}/benchmark.parquet")

    tokens_by_doc = defaultdict(list)
    for doc_id, _, piece in rows(
        corpus_pipeline.run(spark, output), "doc_id start ids"
    ):
        tokens_by_doc[doc_id] += np.frombuffer(piece, "<u4").tolist()
    assert {token_ids.pop() for token_ids in tokens_by_doc.values()} == {EOS_TOKEN_ID}
    decode = tokenizers.Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER)).decode
    expected = dict(enumerate(clean_texts)) | {
        22: " ".join(words),
        26: f"{random_text('secret', 100)} [REDACTED]",
    }
    assert {
        doc_id: decode(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    } == expected
