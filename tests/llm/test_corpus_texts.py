"""Token ids against the tokenizers library, and secrets against plain search."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
from string import ascii_letters, ascii_lowercase, ascii_uppercase

import pytest
from tokenizers import Tokenizer

from scriptorium.llm.bpe import BATCH_CHARS, Encoder, add_decoded, add_token_ids
from scriptorium.llm.secret_scan import add_secrets, entropy_windows


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_ids_match_the_library(spark, tokenizer):
    rng = random.Random(1)
    letters = "aaabehinorstth'  \n\t.,!éßΣİ日\U0001f469‍"
    texts = [None, "", " ", "a", "It's 2024, DON'T!!", "<|endoftext|>x<|startoftext|><|END|> <|", "ΟΔΟΣ",
             "éé\x00\x1c\x85", "hahahahahahaha" * 50, "z" * 3000]
    texts += ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(400)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, decoded string")
    library = Tokenizer.from_file(tokenizer)
    for r in add_decoded(add_token_ids(rows, tokenizer), tokenizer).collect():
        ids = library.encode(texts[r.id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids, texts[r.id]
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_tokens_taken_in_slices_stay_with_their_texts(spark, tokenizer):
    rows = spark.range(0, 1_500, 1, 1).selectExpr("id", "repeat(concat('text ', id, ' '), 50) AS text")
    assert rows.selectExpr("sum(length(text))").first()[0] > BATCH_CHARS
    for r in add_decoded(add_token_ids(rows, tokenizer), tokenizer, readable=True).collect():
        assert r.decoded.replace(" ", "") == r.text.replace(" ", "")


def test_long_unbroken_words_take_memory_in_proportion(tokenizer):
    rng = random.Random(8)
    with open(tokenizer, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    word = "".join(rng.choices(ascii_lowercase, k=5_000))
    assert encoder.encode([word])[0].tolist() == Tokenizer.from_file(tokenizer).encode(word, add_special_tokens=False).ids
    tracemalloc.start()
    sizes = []
    for letters in (20_000, 200_000):
        tracemalloc.reset_peak()
        before = tracemalloc.get_traced_memory()[0]
        assert len(encoder.encode(["".join(rng.choices("acgt", k=letters))])[0]) > letters / 8
        sizes.append(tracemalloc.get_traced_memory()[1] - before)
    tracemalloc.stop()
    assert sizes[1] < 15 * sizes[0] and sizes[1] < 200_000_000


def test_only_needed_beginnings_of_words_are_encoded(tokenizer, monkeypatch):
    with open(tokenizer, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    found, last_token = [], encoder.last_token
    monkeypatch.setattr(encoder, "last_token", lambda *args: found.append(last_token(*args)) or found[-1])
    assert len(encoder.encode(["international government information"])[0]) == 3
    assert len(found) == 3


def test_plain_ascii_texts_match_the_library(tokenizer):
    rng = random.Random(3)
    with open(tokenizer, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    texts = ["".join(map(chr, rng.choices(range(128), k=300))) for _ in range(200)]
    texts += ["=" * 5_003, "=" * 90 + " " + "=" * 4_000 + "x", "it's they'll I'D 'sound 12ab"]
    library = Tokenizer.from_file(tokenizer)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_ids_without_a_token_are_left_out(spark, tokenizer):
    rows = spark.createDataFrame([(0, [0, -1, None, 1]), (1, None), (2, [10**6]), (3, [2])], "id long, token_ids array<int>")
    assert {r.id: r.decoded for r in add_decoded(rows, tokenizer).collect()} == {0: '! "', 1: "", 2: "", 3: "#"}


def test_readable_text_comes_back(spark, tokenizer):
    text = "café au lait , 3 日本 <|endoftext|> it 's"
    rows = add_decoded(add_token_ids(spark.createDataFrame([(text,), (None,)], "text string"), tokenizer), tokenizer, readable=True)
    assert [r.decoded for r in rows.collect()] == [text, ""]


def test_no_texts_give_no_tokens(spark, tokenizer):
    rows = add_decoded(add_token_ids(spark.createDataFrame([], "text string"), tokenizer), tokenizer)
    assert rows.count() == 0


def spans(spark, texts, **options):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, secrets string")
    found = sorted(add_secrets(rows, **options).collect(), key=lambda r: r.id)
    return [[(s.kind, s.start, s.end) for s in r.secrets] for r in found]


# All keys below are made up for the test.
def test_known_forms_are_found_whole(spark):
    key = "AKIA" + "Q7" * 8
    assert spans(spark, [
        'x Password = "hunter22" y', "toKen=abcdefgh API-KEY=abcdef", 'apikey":"short', f"\U0001f600 {key}", "AKIA123",
        "0123456789abcdef01234567 0123", "secret=token:abcdefgh", None, "",
    ]) == [
        [("assign", 2, 22)], [], [], [("access", 2, 22)], [], [("hex", 0, 24)], [], [], [],
    ]


def test_random_strings_are_found_and_words_are_not(spark):
    rng = random.Random(2)
    key = "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=40))
    texts = [f"see {key} there", "Donaudampfschifffahrtsgesellschaftskapitaen and incomprehensibilities", "=" * 90,
             "docs/guides/getting-started/installation", "123e4567-e89b-12d3-a456-426614174000"]
    found = spans(spark, texts)
    assert [k for k, _, _ in found[0]] == ["entropy"] and found[0][0][1] < 10 and found[0][0][2] > 38
    assert found[1:] == [[], [], [], []]
    assert spans(spark, texts[:1], allow=(re.escape(key),)) == [[]]


def test_random_strings_beside_known_forms_are_found(spark):
    rng = random.Random(5)
    letters = "ghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    key, commit = "".join(rng.sample(letters, 40)), "0a1b2c3d4e" * 4
    texts = [f"/builds/{commit}/{key}", f"{key}_token=abcdef", f"{key}/{commit}/{key}"]
    for text, found in zip(texts, spans(spark, texts)):
        random_parts = [text[a:b] for kind, a, b in found if kind == "entropy"]
        assert len(random_parts) == text.count(key) and all(key in part for part in random_parts)
        assert len(found) == len(random_parts) + 1


def test_an_allowed_part_does_not_hide_the_key_beside_it(spark):
    rng = random.Random(6)
    key = "".join(rng.sample("ghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", 40))
    uuid = "123e4567-e89b-12d3-a456-426614174000"
    texts = [f"EXAMPLE_APP_KEY={key}", f"/example-app/{key}", f"{key}/0123456789", f"{uuid}/{key}"]
    for text, found in zip(texts, spans(spark, texts)):
        assert [kind for kind, _, _ in found] == ["entropy"] and key in text[found[0][1] : found[0][2]]
    harmless = ["ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", f"/{uuid}/{uuid}",
                "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "0123456789/1234567890/0123456789"]
    assert spans(spark, harmless) == [[]] * 4


def test_keys_of_letters_alone_are_told_from_words(spark):
    rng = random.Random(7)
    for letters in (ascii_lowercase, ascii_uppercase, ascii_letters):
        keys = ["".join(rng.choices(letters, k=32)) for _ in range(200)]
        assert sum(map(bool, spans(spark, keys))) >= 190
        assert sum(map(bool, spans(spark, [f"/app/config/MY_KEY={key}" for key in keys]))) >= 190
    words = ["internationalization", "getElementsByTagNameFromDocument", "Rechtsschutzversicherungsgesellschaften",
             "MAXIMUM_NUMBER_OF_CONNECTIONS", "/usr/share/applications/settings", "anticonstitutionnellement",
             "how-to-make-your-own-sourdough-bread-at-home"]
    assert spans(spark, words) == [[]] * len(words)


def test_a_text_full_of_secrets_is_scanned_in_linear_time(spark):
    rng = random.Random(4)
    parts, at, expected = [], 0, []
    for i in range(30_000):
        known = f"password={i:08} "
        loose = "".join(rng.sample("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", 20)) + " "
        expected += [("assign", at, at + len(known) - 1), ("entropy", at + len(known), at + len(known) + 20)]
        parts += [known, loose]
        at += len(known) + len(loose)
    assert spans(spark, ["".join(parts)]) == [expected]


def test_windows_match_entropy_computed_anew():
    rng = random.Random(3)
    for _ in range(60):
        text = "".join(rng.choices("abcdefgh"[: rng.randrange(1, 9)], k=rng.randrange(30)))
        covered = set()
        for i in range(len(text) - 7):
            part = text[i : i + 8]
            entropy = -sum(part.count(c) / 8 * math.log2(part.count(c) / 8) for c in set(part))
            if entropy >= 2.2:
                covered |= set(range(i, i + 8))
        found = list(entropy_windows(text, 2.2, 8))
        assert {i for a, b in found for i in range(a, b)} == covered
        assert all(b <= c for (_, b), (c, _) in zip(found, found[1:]))
