"""Compile a template by constant-folding its AST and converting it to nested closures.

Templates are sandboxed by construction: no source code is generated or evaluated, dot access looks
up keys and never attributes, and only allowlisted operations can be called. Each render has a work
budget, which prevents unbounded loops and output.
"""

import operator
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from barolake.llm.chat.syntax import (
    Assignment,
    Body,
    Branch,
    Constant,
    Expression,
    Generation,
    Loop,
    Operation,
    Output,
    Statement,
    TemplateError,
    Variable,
    parse,
)

_DEFAULT_WORK_BUDGET = 2**20
_EVALUATION_ERRORS = (TypeError, ValueError, ArithmeticError)


@dataclass
class RenderState:
    """A render's output buffer, remaining work budget and ``generation`` spans in code points."""

    allowance: int
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def spend(self, cost: int) -> None:
        self.allowance -= cost
        if self.allowance < 0:
            raise TemplateError("the template used up its allowance of work")

    def write(self, text: str) -> None:
        self.spend(len(text))
        self.pieces.append(text)
        self.length += len(text)

    def mark_since(self, start: int) -> None:
        while self.spans and self.spans[-1][0] >= start:
            self.spans.pop()
        self.spans.append((start, self.length))


Scope = dict[str, object]
Closure = Callable[[Scope, RenderState], object]


class Template:
    """A compiled template. ``constants`` are compile-time variables used for constant folding."""

    def __init__(
        self, source: str, constants: Mapping[str, object] | None = None
    ) -> None:
        self._constants = dict(constants or {})
        try:
            tree = parse(source)
            foldable_names = self._constants.keys() - set(_assigned_names(tree))
            self.tree = _fold_body(
                tree, {name: self._constants[name] for name in foldable_names}
            )
            self._run = _compile_body(self.tree)
        except RecursionError:
            raise TemplateError("the template is nested too deeply") from None

    def render(
        self, variables: Scope, allowance: int = _DEFAULT_WORK_BUDGET
    ) -> RenderState:
        """Render the template with ``variables``, which must hold plain data.

        ``allowance`` is the work budget, which counts generated characters and loop iterations.
        """
        state = RenderState(allowance)
        try:
            self._run(self._constants | variables, state)
        except _EVALUATION_ERRORS as error:
            raise TemplateError(str(error)) from error
        return state


def _as_text(value: object) -> str:
    if isinstance(value, list | dict):
        raise TemplateError("a list or mapping cannot be printed")
    return "" if value is None else str(value)


def _get_item(value: object, key: object) -> object:
    """Look up a key or index. Missing items evaluate to None, like undefined variables."""
    if isinstance(value, dict):
        return value.get(key)
    indexable = isinstance(value, list | str) and isinstance(key, int)
    return value[key] if indexable and -len(value) <= key < len(value) else None


def _slice(items: object, start: int | None, end: int | None = None) -> str | list:
    return (items if isinstance(items, str) else list(items))[start:end]


def _to_flat_list(*items: object) -> list:
    if any(isinstance(item, list) for item in items):
        raise TemplateError("a list cannot hold a list")
    return list(items)


def _raise_template_error(reason: object) -> None:
    raise TemplateError(_as_text(reason))


_OPERATIONS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "//": operator.floordiv,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _as_text(left) + _as_text(right),
    "not": operator.not_,
    "in": lambda item, items: item in items,
    "not in": lambda item, items: item not in items,
    "[]": _get_item,
    "[:]": _slice,
    "[,]": _to_flat_list,
    "is defined": lambda value: value is not None,
    "is none": lambda value: value is None,
    "is string": lambda value: isinstance(value, str),
    "default": lambda value, fallback: fallback if value is None else value,
    "length": len,
    "string": _as_text,
    "trim": str.strip,
    "strip": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "title": str.title,
    "capitalize": str.capitalize,
    "startswith": str.startswith,
    "endswith": str.endswith,
    "replace": str.replace,
    "join": lambda items, separator="": str.join(separator, items),
    "raise_exception": _raise_template_error,
}
# These can return results far larger than their operands, so charge the budget before running them.
_GROWTH_ESTIMATORS: dict[str, Callable[..., int]] = {
    "replace": lambda text, old, new: str.count(text, old) * len(new),
    "join": lambda items, separator="": sum(
        len(item) + len(separator) for item in items
    ),
}
# Index of the operand to return when the first operand is (falsy, truthy).
_SHORT_CIRCUIT_OPERATORS = {"and": (0, 1), "or": (1, 0), "if": (2, 1)}


def _assigned_names(body: Body) -> Iterator[str]:
    for node in body:
        if isinstance(node, Assignment | Loop):
            yield node.name
        if isinstance(node, Branch | Loop | Generation):
            yield from _assigned_names(node.body)
        if isinstance(node, Branch):
            yield from _assigned_names(node.otherwise)


def _fold_body(body: Body, constants: Scope) -> Body:
    """Fold constants, eliminate dead branches and merge adjacent constant outputs."""
    folded: list[Statement] = []
    for node in (new for old in body for new in _fold_statement(old, constants)):
        match folded[-1:], node:
            case _, Output(Constant("" | None)):
                pass
            case [Output(Constant(str() | int() as left))], Output(
                Constant(str() | int() as right)
            ):
                folded[-1] = Output(Constant(f"{left}{right}"))
            case _:
                folded.append(node)
    return tuple(folded)


def _fold_statement(node: Statement, constants: Scope) -> Body:
    match node:
        case Branch(condition, body, else_body):
            condition = _fold(condition, constants)
            if isinstance(condition, Constant):
                return _fold_body(body if condition.value else else_body, constants)
            body = _fold_body(body, constants)
            else_body = _fold_body(else_body, constants)
            return (Branch(condition, body, else_body),)
        case Loop(name, items, body):
            return (Loop(name, _fold(items, constants), _fold_body(body, constants)),)
        case Generation(body):
            return (Generation(_fold_body(body, constants)),)
    return (node._replace(value=_fold(node.value, constants)),)


def _fold(node: Expression, constants: Scope) -> Expression:
    if isinstance(node, Variable) and node.name in constants:
        return Constant(constants[node.name])
    if not isinstance(node, Operation):
        return node
    operands = tuple(_fold(operand, constants) for operand in node.operands)
    if (
        node.name in _SHORT_CIRCUIT_OPERATORS
        and operands
        and isinstance(operands[0], Constant)
    ):
        return operands[_SHORT_CIRCUIT_OPERATORS[node.name][bool(operands[0].value)]]
    node = Operation(node.name, operands)
    if not all(isinstance(operand, Constant) for operand in operands):
        return node
    try:
        return Constant(
            _compile_expression(node)({}, RenderState(_DEFAULT_WORK_BUDGET))
        )
    except _EVALUATION_ERRORS:
        # Defer the error to render time, since this expression may never be evaluated.
        return node


def _compile_body(body: Body) -> Closure:
    statements = [_compile_statement(node) for node in body]

    def run(scope: Scope, state: RenderState) -> None:
        for statement in statements:
            statement(scope, state)

    return run


def _compile_statement(node: Statement) -> Closure:
    match node:
        case Output(expression):
            evaluate = _compile_expression(expression)
            return lambda scope, state: state.write(_as_text(evaluate(scope, state)))
        case Assignment(name, expression):
            evaluate = _compile_expression(expression)
            return lambda scope, state: scope.update({name: evaluate(scope, state)})
        case Branch(condition, body, else_body):
            predicate = _compile_expression(condition)
            if_true = _compile_body(body)
            if_false = _compile_body(else_body)
            return lambda scope, state: (
                if_true if predicate(scope, state) else if_false
            )(scope, state)
        case Loop(name, items, body):
            return _make_loop_closure(
                name, _compile_expression(items), _compile_body(body)
            )
    return _make_generation_closure(_compile_body(node.body))


def _make_loop_closure(name: str, items: Closure, body: Closure) -> Closure:
    def run(scope: Scope, state: RenderState) -> None:
        values = items(scope, state) or []
        for index, value in enumerate(values):
            state.spend(1)
            loop_context = {
                "index0": index,
                "index": index + 1,
                "length": len(values),
                "first": index == 0,
                "last": index == len(values) - 1,
            }
            body(scope | {name: value, "loop": loop_context}, state)

    return run


def _make_generation_closure(body: Closure) -> Closure:
    def run(scope: Scope, state: RenderState) -> None:
        start = state.length
        body(scope, state)
        state.mark_since(start)

    return run


def _compile_expression(node: Expression) -> Closure:
    match node:
        case Constant(value):
            return lambda scope, state: value
        case Variable(name):
            return lambda scope, state: scope.get(name)
    match node.name, [_compile_expression(operand) for operand in node.operands]:
        case "and", [left, right]:
            return lambda scope, state: left(scope, state) and right(scope, state)
        case "or", [left, right]:
            return lambda scope, state: left(scope, state) or right(scope, state)
        case "if", [predicate, if_true, if_false]:
            return lambda scope, state: (
                if_true if predicate(scope, state) else if_false
            )(scope, state)
        case name, operands if name in _OPERATIONS:
            return _make_call_closure(
                _OPERATIONS[name], _GROWTH_ESTIMATORS.get(name), operands
            )
    raise TemplateError(f"there is no filter, test or function {node.name!r}")


def _make_call_closure(
    func: Callable, estimate_growth: Callable | None, operands: list[Closure]
) -> Closure:
    def run(scope: Scope, state: RenderState) -> object:
        args = [operand(scope, state) for operand in operands]
        if estimate_growth:
            state.spend(estimate_growth(*args))
        result = func(*args)
        state.spend(
            len(result)
            if isinstance(result, str | list) and func is not _get_item
            else 1
        )
        return result

    return run
