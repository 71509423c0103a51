"""Composed jobs: the daily panel and the analyses built on feeds and reports."""
