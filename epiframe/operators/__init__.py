"""The analyses as DataFrame-to-DataFrame functions, with oracle SQL beside each module."""
