"""Readers and decoders that turn landed vendor feeds into typed, uncleaned rows."""
