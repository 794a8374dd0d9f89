"""Alert triggers and the alert outbox. This package does not send email."""
