import itertools
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from offerloom.llm.tokenizing import Encoder, extract_merge_ranks


@pytest.mark.parametrize(
    "name, byte_level", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_token_ids_match_full_text_tokenization(name, byte_level):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    merge_ranks = extract_merge_ranks(tokenizer_json)
    tokenizer.encode_special_tokens = True
    assert bool(merge_ranks) == byte_level
    # Fuzz with deliberately garbled text to cover every whitespace character in varied contexts.
    whitespace = [
        chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
    ] + ["᠎", "​", "﻿"]
    fragments = (
        [" "] * 40
        + [
            "the",
            "'s",
            "'",
            "ing",
            "12",
            "\n",
            "<|endoftext|>",
            "...",
            "😀",
            "漢字",
            "é",
        ]
        * 4
        + whitespace
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5000)]
    texts += [
        f" {chr(codepoint)}a a{chr(codepoint)}1 {chr(codepoint)}"
        for codepoint in range(0x300)
    ] + [" " + "ab" * 5000, ""]
    encoder = Encoder(tokenizer_json, merge_ranks)
    for batch_start, batch_size in [(0, len(texts)), (7, 20), (len(texts) - 1, 1)]:
        token_ids, offsets = encoder.encode(
            pa.array(texts).slice(batch_start, batch_size)
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts[batch_start : batch_start + batch_size]
        ]
        assert [
            token_ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == expected
