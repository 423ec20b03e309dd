"""Byte-level helpers that tasks apply to one video header or one image at a time."""
