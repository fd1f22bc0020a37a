import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from credsift.llm.bpe import ByteBpe, decode_ids, encode_texts


@pytest.fixture(scope="module")
def reference(vocabulary_file):
    return Tokenizer.from_file(vocabulary_file)


def test_every_character_is_encoded_like_the_tokenizers_library(vocabulary_file, reference):
    bpe = ByteBpe(vocabulary_file)
    points = [c for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(points), 997):
        text = "".join(f"a{chr(c)}{chr(c)} {chr(c)}1" for c in points[at: at + 997])
        assert bpe.encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_joined_halves_equal_one_piece(vocabulary_file, reference):
    bpe, rng = ByteBpe(vocabulary_file), random.Random(5)
    alphabets = ["ab", "aeth", "the'sand", " ", " \n", "!?'", "01", "é中\U0001f600", "a b1.'s<|endoftext|>", "=-"]
    for i in range(400):
        text = "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 300)))
        text += rng.choice(["", "<|endoftext|>", " word", "'s", "é" * 40]) + text[: rng.randint(0, 60)]
        parts = bpe.cut(text, rng.choice([3, 7, 20]))
        assert "".join(p for p, _ in parts) == text
        ids = bpe.join_all([bpe.encode(p) for p, _ in parts], [g for _, g in parts])
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids, (i, text)


def test_tables_round_trip(spark, odd_documents, vocabulary_file, reference):
    encoded = encode_texts(odd_documents, vocabulary_file, leaf_chars=900)
    rows = decode_ids(encoded, vocabulary_file).collect()
    key = lambda pair: (str(pair[0]), pair[1])
    assert sorted(((r.id, r.decoded) for r in rows), key=key) == sorted(
        ((r.doc_id, r.text or "") for r in odd_documents.collect()), key=key)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode(r.decoded, add_special_tokens=False).ids
    assert encode_texts(odd_documents.limit(0), vocabulary_file).count() == 0
