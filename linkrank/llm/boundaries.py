"""Safe split points in UTF-8 texts, at positions where a tokenizer would start a new token.

Both public functions take the concatenated bytes of the texts and their offsets, and return
ascending byte positions that lie strictly inside a text.
"""

import numpy as np

# The line breaks, tabs and punctuation that end a word, in ASCII and in Chinese or Japanese text.
_ASCII_PUNCTUATION = b'\t\n\r!"),./:;?'
_CJK_PUNCTUATION = "、。！，？"

_IS_PUNCTUATION = np.array([byte in _ASCII_PUNCTUATION for byte in range(256)])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def _text_edge_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    at_edge = np.zeros(len(data) + 1, bool)
    at_edge[offsets] = True
    return at_edge


def find_space_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of spaces that follow a visible character and do not end their text.

    A character counts as visible if its UTF-8 lead byte rules out all whitespace.
    """
    spaces, at_edge = np.flatnonzero(data == ord(" ")), _text_edge_mask(data, offsets)
    spaces = spaces[~at_edge[spaces] & ~at_edge[spaces + 1]]
    prev1, prev2, prev3 = (data[np.maximum(spaces - lag, 0)] for lag in (1, 2, 3))
    after_ascii = (prev1 > ord(" ")) & (prev1 < 0x7F)
    after_two_byte_char = (prev2 >= 0xC3) & (prev2 <= 0xDF)
    after_asian_script = (prev3 == 0xE0) | ((prev3 >= 0xE4) & (prev3 <= 0xED))
    return spaces[after_ascii | after_two_byte_char | after_asian_script]


def find_punctuation_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of punctuation after an ASCII alphanumeric or a U+5000-U+9FFF ideograph.

    These can split texts that have no spaces, such as word lists, minified code and Chinese prose.
    """
    is_punctuation = _IS_PUNCTUATION[data]
    for first, second, third in map(str.encode, _CJK_PUNCTUATION):
        is_punctuation[:-2] |= (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
    positions = np.flatnonzero(is_punctuation & ~_text_edge_mask(data, offsets)[:-1])
    lead_bytes = data[np.maximum(positions - 3, 0)]
    return positions[
        _IS_ALPHANUMERIC[data[positions - 1]]
        | ((lead_bytes >= 0xE5) & (lead_bytes <= 0xE9))
    ]
