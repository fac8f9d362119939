"""Readers for the session, export, score and model-spec tables, and the model store."""
