"""Buyer analytics: retention, volume classification and account ownership."""
