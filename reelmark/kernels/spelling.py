"""Unicode normalization, for which Spark has no built-in function."""

import pyarrow as pa
import pyarrow.compute as pc


def fold_spelling(names: pa.Array) -> pa.Array:
    """Trim, lowercase and NFC-normalize names."""
    return pc.utf8_normalize(pc.utf8_lower(pc.utf8_trim_whitespace(names)), "NFC")
