"""Extract the main text of web pages by inferring each host's template."""

from matinee.llm.extraction.pages import deduce_templates, extract_main_text

__all__ = ["deduce_templates", "extract_main_text"]
