"""Ids of blocks of texts against the tokenizer's own, text by text."""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from contrail.llm.token_store import TOKENIZER_FILE, WordEncoder
from contrail.llm.words import Texts

# Made-up texts: signs after letters, accents and digits, special tokens, odd white space, a very long word.
TEXTS = ["", None, " ", "a", ".", "end.", ". next", "x÷. y×, z", "É. è, ß! a.\nb", "<|endoftext|>. x <|endoftext|>",
         "don't 's b&&& c###", "\x1ca\x85b Σας ΑΣ.", "é. ́a", "日本語 テスト。", "12,345. #$%", "A" * 3000, "\r\n\tq"]


def test_blocks_equal_single_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    tokenizer: Tokenizer = encoder.tokenizer
    expected = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in TEXTS]
    for block_bytes in (1, 20, 1 << 20):
        found = []
        for _, block in Texts.blocks(pa.array(TEXTS), block_bytes):
            ids, counts = encoder.encode(block, 2)
            found += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
        assert found == expected
