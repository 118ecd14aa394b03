"""Text analytics for lesson subtitles: words, keywords, cues and course-level statistics."""
