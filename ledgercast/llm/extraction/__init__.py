"""Extract the main text of web pages with a recurrent block labeller."""

from ledgercast.llm.extraction.labeller import extract_main_text, train_block_labeller

__all__ = ["extract_main_text", "train_block_labeller"]
