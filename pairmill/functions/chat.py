"""Chat message arrays and chat-template rendering as JVM expressions (no UDF).

Messages are ``array<struct<role, content>>``. Rendering joins one formatted string per
message; ``array_join`` silently skips null elements, so callers must set aside
messages with a null role or content first (``has_null_part``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairmill.schemas import MESSAGES


@dataclass(frozen=True)
class ChatTemplate:
    """A chat layout: each message is ``start + role + sep + content + end``."""
    start: str = "<|im_start|>"
    sep: str = "\n"
    end: str = "<|im_end|>\n"
    generation_prompt: str = "<|im_start|>assistant\n"


#: The public ChatML layout, the default template.
CHATML = ChatTemplate()


def message(role: Column | str, content: Column | str) -> Column:
    """One message struct; a string role is taken as a literal."""
    r = F.lit(role) if isinstance(role, str) else role
    c = F.col(content) if isinstance(content, str) else content
    return F.struct(r.cast("string").alias("role"), c.cast("string").alias("content"))


def messages(*items: Column) -> Column:
    """An array of message structs."""
    return F.array(*items).cast(MESSAGES)


def with_history(system: Column, history: Column, user: Column) -> Column:
    """System message, then the stored history unchanged (null means none), then the user turn."""
    return F.concat(F.array(system), F.coalesce(history, F.array().cast(MESSAGES)), F.array(user)).cast(MESSAGES)


def has_null_part(msgs: Column) -> Column:
    """True when some message has a null role or content (or the array is null)."""
    return F.coalesce(F.exists(msgs, lambda m: m["role"].isNull() | m["content"].isNull()), F.lit(True))


def render(msgs: Column, add_generation_prompt: bool, template: ChatTemplate = CHATML) -> Column:
    """Render messages to one prompt string, optionally opening an assistant turn."""
    body = F.array_join(F.transform(msgs, lambda m: F.concat(F.lit(template.start), m["role"], F.lit(template.sep),
                                                             m["content"], F.lit(template.end))), "")
    return F.concat(body, F.lit(template.generation_prompt)) if add_generation_prompt else body
