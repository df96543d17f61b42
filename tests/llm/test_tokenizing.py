import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabulens.llm.queries import get_tokenizer_path
from tabulens.llm.tokenizing import Encoder

# Synthetic text fragments covering both sides of every boundary where the encoder may split.
FRAGMENTS = (
    *(
        "word",
        "Then",
        "s",
        "'",
        "'ll",
        "7",
        ".",
        ",",
        "...",
        ".\n",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
    ),
    *(
        " ",
        " ",
        "  ",
        "é",
        "ß",
        "×",
        "÷",
        "Ā",
        "λ",
        "ж",
        "\u0301",
        "\0",
        "\u00a0",
        "<|endoftext|>",
    ),
    *("<a.b>", "\u2028", "語"),
)


def with_a_dotted_special_token(settings):
    settings["added_tokens"].append(
        settings["added_tokens"][0] | {"id": 50257, "content": "<a.b>"}
    )


def with_a_merge_of_the_zero_byte(settings):
    model = settings["model"]
    model["vocab"]["sĀ"] = model["vocab"].pop(
        "".join(model["merges"].pop()).replace(" ", "")
    )
    model["merges"].insert(
        0, "s Ā" if isinstance(model["merges"][0], str) else ["s", "Ā"]
    )


@pytest.mark.parametrize(
    "edit", [dict, with_a_dotted_special_token, with_a_merge_of_the_zero_byte]
)
def test_splitting_at_line_breaks_and_punctuation_preserves_token_ids(edit):
    settings = json.loads(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    edit(settings)
    tokenizer_json = json.dumps(settings)
    rng = random.Random(48)
    texts = ["".join(rng.choices(FRAGMENTS, k=n % 30)) for n in range(6_000)]
    token_ids, offsets = Encoder(tokenizer_json).encode(
        pa.array(texts), np.dtype("<u2")
    )
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_plain_words_bypass_pre_tokenizer():
    encoder = Encoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    tokenizer, recorded_texts = encoder.tokenizer, []

    class TokenizerSpy:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **kwargs):
            recorded_texts.extend(texts)
            return tokenizer.encode_batch_fast(texts, **kwargs)

    vars(encoder)["tokenizer"] = TokenizerSpy()
    text = "Two cafés, one.\nThree 45 six."
    token_ids, _ = encoder.encode(pa.array([text]), np.dtype("<u2"))
    assert (
        token_ids.tolist() == tokenizer.encode(text).ids
        and "".join(recorded_texts) == ",.\n 45"
    )
