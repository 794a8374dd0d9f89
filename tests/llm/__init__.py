"""Tests for the corpus operators. All texts are synthetic, including the toxic and corrupted examples."""
