"""Relational operators over article tables and message streams."""
