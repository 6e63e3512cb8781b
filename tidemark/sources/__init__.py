"""Scans, landing-area writers and readers, and the vendor/provider re-aimed sources."""
