"""Reference encoding of whole texts using the `tokenizers` library."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from tokenizers import Tokenizer


def load_reference_encoder(path: str, eos_token_id: int) -> Callable[[str], list[int]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        eos_token_id,
    ]


def to_uint32_bytes(token_ids: Sequence[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()
