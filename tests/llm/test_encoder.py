import os

import pandas as pd
import pytest

from reviewlake.llm import token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
TOKENIZER = os.path.join(FOLDER, "word_bpe_49k.json")


def test_tasks_share_the_encoder(spark, tmp_path):
    documents = spark.range(400).selectExpr("id as doc_id", "concat('word', id % 50) as text")
    token_files.write_token_files(documents, str(tmp_path / "ids"), TOKENIZER, 2)

    def kept(batches):
        for _ in batches:
            yield pd.DataFrame({"words": [len(token_files.encoder_of(TOKENIZER))]})

    # The tasks of the writing job have left their words with the workers.
    assert spark.range(0, 64, 1, 64).mapInPandas(kept, "words long").where("words > 0").count() > 0


def test_encoder_forgets_by_bytes():
    encoder = token_files.WordEncoder(TOKENIZER, most_bytes=2_000_000)
    texts = [("语" * 300 + str(i)).encode() for i in range(1500)]  # made up: unspaced paragraphs
    expected = [i for t in texts for i in [*encoder.tokenizer.encode(t.decode(), add_special_tokens=False).ids, 2]]
    found = [i for k in range(0, 1500, 100) for i in encoder.documents(texts[k:k + 100], 2)[0].tolist()]
    assert found == expected
    assert len(encoder) < 500


def test_cased_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_files.WordEncoder(os.path.join(FOLDER, "byte_bpe_50k.json"))
