"""Client for external LLM services that implement the chat completions API."""

import json
import os
import time
import urllib.error
import urllib.request
from dataclasses import dataclass
from http import HTTPStatus

# Safe to retry: the service rejected the request without processing or billing it.
_RETRYABLE_STATUSES = (HTTPStatus.TOO_MANY_REQUESTS, HTTPStatus.SERVICE_UNAVAILABLE)


@dataclass(frozen=True)
class ChatService:
    """Sends one prompt per call and returns the response text.

    The API key is read on each executor from the environment variable named by ``key_variable``,
    so it never appears in a query plan, a log or a stored table.
    """

    endpoint: str
    model: str
    key_variable: str | None = None
    max_tokens: int = 150
    temperature: float = 0.1
    timeout_seconds: float = 60.0
    pauses_when_busy: tuple[float, ...] = (1.0, 4.0, 16.0)

    def __call__(self, prompt: str, idempotency_key: str) -> str:
        for backoff_seconds in self.pauses_when_busy:
            try:
                return self._send(prompt, idempotency_key)
            except urllib.error.HTTPError as error:
                if error.code not in _RETRYABLE_STATUSES:
                    raise
            time.sleep(backoff_seconds)
        return self._send(prompt, idempotency_key)

    def _send(self, prompt: str, idempotency_key: str) -> str:
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": idempotency_key,
        }
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable].strip()}"
        body = {
            "model": self.model,
            "messages": [{"role": "user", "content": prompt}],
            "max_tokens": self.max_tokens,
            "temperature": self.temperature,
        }
        request = urllib.request.Request(
            self.endpoint, json.dumps(body).encode(), headers
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]
