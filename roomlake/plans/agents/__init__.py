"""Verification of advertisers against the public agent registry."""
