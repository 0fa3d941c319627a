"""Binary sentiment classification (Positive or Negative) with a user-supplied model."""
