import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer
from trackdensity.llm.packing import differencing, pack


def test_differencing_gives_near_equal_sums():
    sizes = [(k * 7919) % 500 + 1 for k in range(900)]
    sums = np.bincount(differencing(sizes, 60), sizes, minlength=60)
    assert sums.sum() == sum(sizes) and sums.max() - sums.min() <= 0.01 * sums.mean()
    assert sorted(np.bincount(differencing([8, 7, 6, 5, 4], 2), [8, 7, 6, 5, 4])) == [14, 16]
    assert differencing([3], 4) == [0] and differencing([], 2) == []


def test_pieces_restore_every_document(documents, prose):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = {**prose, 90: None, 91: "", 92: "\n \t", 93: "Ünïcode ﬁ don't <|endoftext|> x", 94: " ".join(prose.values()) * 3}
    pieces, windows = defaultdict(list), defaultdict(list)
    rows = pack(documents(texts), path, window=256, piece=64).collect()
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]))
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in texts.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for start, length, crc, tokens in sorted(pieces[doc_id]):
            assert (start, tokens) == (at, len(ids))
            assert crc == zlib.crc32(np.array(ids[at:at + length], "<u4").tobytes())
            at += length
        assert at == len(ids)
    filled = 0
    for window in windows.values():
        end = 0
        for offset, length in sorted(window):
            assert offset == end
            end += length
        assert end <= 256
        filled += end
    assert filled > 0.95 * 256 * len(windows)


def test_repeated_and_null_ids_and_empty_table(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack(documents([(1, "a b"), (1, "a b"), (None, "c")]), path).collect()
    assert sorted((r["doc_id"] or 0, r["length"]) for r in rows) == [(0, 2), (1, 3), (1, 3)]
    assert pack(documents([]), path).count() == 0
