"""Test suite for tabloom. TEST_DATA_DIR points to the directory containing the sample tables."""
