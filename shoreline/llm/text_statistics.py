"""Character classes and word repetition of texts, inside a Python worker."""

from __future__ import annotations

import numpy as np

# One class per UTF-8 byte: letters by case, digits, white space, common marks
# one by one, other symbols, and bytes of characters beyond ASCII.
CLASSES = ["other", "lower", "upper", "digit", "blank", "line end", "full stop", "comma", "exclamation", "bar",
           "symbol", "beyond ASCII"]
_CLASS_OF = np.zeros(256, np.uint8)
for _name, _characters in {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "blank": b" \t", "line end": b"\n\r\v\f", "full stop": b".", "comma": b",", "exclamation": b"!", "bar": b"|",
    "symbol": b"#*$%&<>@^_~+={}[]\\/", "beyond ASCII": bytes(range(128, 256)),
}.items():
    _CLASS_OF[list(_characters)] = CLASSES.index(_name)


def class_counts(text: str) -> np.ndarray:
    """Bytes of the text in each of :data:`CLASSES`."""
    return np.bincount(_CLASS_OF[np.frombuffer(text.encode(), np.uint8)], minlength=len(CLASSES))
