"""Extract the main text of a web page using a graphical model over its DOM tree."""

from priceloupe.llm.main_text.extraction import extract_main_text, train_content_model
from priceloupe.llm.main_text.layouts import labelled_layouts

__all__ = ["extract_main_text", "labelled_layouts", "train_content_model"]
