import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from capwise.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with odd characters and strings that look like special tokens.
TEXTS = ["", None, "Don't stop; it's 1234 <|endoftext|> ΟΔΟΣ ΟΔΟΣ. İx", "a\u0301 e\u00a0f\x1cg\x85h \u2003 日本語 ß\u0300 \u0301x 'RE 're",
         "word " * 5000, "née " * 1300, "Éa, ÀÿØ. ªb µ º. a., ß×ü÷ .a , . a\u0301, ñ\u0303.", "\n\t ", "one two three " * 170]


def test_word_by_word_ids_equal_the_tokenizer(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 5)
    words = packing.WordIds(open(PATH, encoding="utf-8").read())
    plain = Tokenizer.from_file(PATH)
    for text in [t or "" for t in TEXTS]:
        got = np.frombuffer(words.encode([text.encode()])[0], "<u4").tolist()
        assert got == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("capacity", [2048, 64])
def test_pieces_rebuild_every_document(spark, capacity):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 30)] + [(None, "no id", "x"), (3, TEXTS[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    pieces = packing.pack(docs, PATH, capacity).collect()
    plain, built, filled = Tokenizer.from_file(PATH), defaultdict(dict), defaultdict(dict)
    for p in pieces:
        n = len(p.ids) // 4
        filled[p.sequence_id][p.offset] = n
        if p.doc_id not in (None, 3):
            built[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
    for doc, text, _ in rows[:-2]:
        if doc != 3:
            ids = [x for _, part in sorted(built[doc].items()) for x in part]
            assert ids == plain.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in filled.values():
        assert 0 < sum(parts.values()) <= capacity
        assert sorted(parts) == [sum(n for at, n in parts.items() if at < o) for o in sorted(parts)]
    total = sum(len(p.ids) // 4 for p in pieces)
    assert total >= 0.97 * capacity * (len(filled) - 3)
    assert packing.pack(docs.limit(0), PATH).count() == 0
