"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of texts and returns a DataFrame with one row per input
row (or per page). ``jobs`` applies them to whole tables; ``corpus_pipeline.py`` at the top
of the repository chains five of them into a cleaning run.
"""
