"""Operations on text corpora that prepare training data for language models.

Every operator takes and returns DataFrames; ``turnstile.llm.jobs`` applies
them to the ``documents`` table of an input folder.
"""
