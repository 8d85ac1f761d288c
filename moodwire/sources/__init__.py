"""Readers for tweets, feed messages, word lists and watch lists."""
