"""Test suite for the library. ``TEST_DATA_DIR`` sets the location of the sample tables."""
