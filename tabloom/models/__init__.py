"""Learners, cross-validation, blending and model inspection."""
