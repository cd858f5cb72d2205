"""Web archives (WARC 1.1) compressed with Zstandard, one frame per record."""

from priceloupe.llm.warc.reader import read_archives
from priceloupe.llm.warc.writer import page_of, write_archives

__all__ = ["page_of", "read_archives", "write_archives"]
