"""Both encoders give the ids of the tokenizers library for any text."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillflow.llm.bpe import VOCABULARY, PairEncoder
from tillflow.llm.token_files import LibraryEncoder
from tillflow.llm.vocabulary import tokenizer_file

# Made-up parts whose case, marks, accents or white space could change a token.
LATIN = ["a", "The", "É", "é", "ñó", "ß", "ª", "µ", "ÿ", "×", "don't", "'s", "'", ".", ",", "...", ").", "$$$"]
LATIN += ["_", "-", "!", "?", "1", "23", "½", " ", "  ", "\n", "\x85", "\xa0", "\xad", "\x00"]
OTHERS = ["Σ", "ς", "J̌", "İ", "日本", "​", "’", "\x1c", "<", ">", "<|endoftext|>", "<|ENDOFTEXT|>", "😀"]
OTHERS += ["\U0002a3ae", "\u1ac0", "\u05b9", "\u0315"]


@pytest.mark.parametrize("encoder", [PairEncoder, LibraryEncoder])
@pytest.mark.parametrize("parts", [LATIN, LATIN + OTHERS], ids=["latin", "any"])
def test_ids_of_the_library(encoder, parts):
    rng = random.Random(3)
    texts = ["", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(20_000))]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    library.no_truncation()
    library.no_padding()
    expected = [np.array(x.ids, "<u4").tobytes() for x in library.encode_batch(texts, add_special_tokens=False)]
    made = encoder(tokenizer_file(VOCABULARY))
    # Twice, so that words come from the cache as well.
    assert made.encode(texts) == expected
    assert made.encode(texts[::-1]) == expected[::-1]
    assert made.encode([]) == []
