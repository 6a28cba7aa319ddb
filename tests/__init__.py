"""Tests for the library. Sample warehouses are read from the directory set in TEST_DATA_DIR."""
