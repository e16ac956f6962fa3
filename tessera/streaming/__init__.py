"""Structured Streaming jobs: file-drop word counts, purchase feeds and online learners."""
