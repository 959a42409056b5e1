"""Algorithms on the tag co-occurrence graph, where edges link tags that appear in the same post."""
