"""Venue jobs based on stored search responses and the venue catalogue."""
