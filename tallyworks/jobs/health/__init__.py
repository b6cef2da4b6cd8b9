"""Outbreak feeds and area health indicators."""
