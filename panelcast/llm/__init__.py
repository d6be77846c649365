"""Operators that turn raw web text and chats into language-model training data.

Every operator takes and returns DataFrames; :mod:`panelcast.llm.queries` holds
the jobs that apply them to whole tables.
"""
