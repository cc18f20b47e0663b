"""Alphabets, given names and titles used to detect and pseudonymize person names."""

from __future__ import annotations

from dataclasses import dataclass

FEMALE = "female_name"
MALE = "male_name"
SURNAME = "surname"


@dataclass(frozen=True)
class Script:
    """A writing system with its letters, common given names and gendered name endings."""

    name: str
    vowels: str
    other_vowels: str
    consonants: str
    given_names: dict[str, list[str]]
    endings: dict[str, str]


LATIN = Script(
    "Latin",
    vowels="aeiou",
    other_vowels="yàáâãäåæèéêëìíîïòóôõöøœùúûüý",
    consonants="bcdfghjklmnprstvwz",
    given_names={
        FEMALE: """Alice Amanda Amy Ana Angela Anna Anne Barbara Camille Carmen Carol Catherine
        Charlotte Claire Claudia Elena Elizabeth Emily Emma Fatima Giulia Hannah Helen Isabel Jane
        Jennifer Jessica Julia Karen Katarzyna Laura Linda Lisa Lucía Margaret Maria María Marie
        Mary Michelle Monika Nancy Nathalie Olga Olivia Patricia Petra Priya Rachel Sabine Sandra
        Sarah Sofia Sophie Susan Ursula""".split(),
        MALE: """Ahmed Alexander Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher
        Daniel David Diego Edward François George Giovanni Hans Henry Ivan Jacques James Javier Jean
        John José Joseph Juan Jürgen Kevin Klaus Luis Marco Mark Matthew Michael Miguel Mohammed
        Nicolas Paul Pedro Peter Pierre Piotr Rahul Richard Robert Samuel Stefan Steven Thomas
        Timothy Walter William Wolfgang""".split(),
    },
    endings={FEMALE: "a", MALE: "o"},
)
CYRILLIC = Script(
    "Cyrillic",
    vowels="аеиоу",
    other_vowels="ыэюяёєії",
    consonants="бвгдзклмнпрстфх",
    given_names={
        FEMALE: """Анастасия Анна Валентина Галина Дарина Екатерина Елена Ирина Ірина Катерина
        Лариса Людмила Марина Мария Марія Наталья Оксана Олена Ольга Светлана Тамара Татьяна
        Тетяна Юлия""".split(),
        MALE: """Александр Алексей Андрей Андрій Богдан Борис Василь Виктор Владимир Володимир
        Дмитрий Дмитро Иван Іван Максим Микола Михаил Николай Олег Олександр Павел Петро Сергей
        Тарас""".split(),
    },
    endings={FEMALE: "а", MALE: "н"},
)
GREEK = Script(
    "Greek",
    vowels="αεηιου",
    other_vowels="ωάέήίόύώϊϋΐΰ",
    consonants="βγδζθκλμνπρτφχ",
    given_names={
        FEMALE: "Αγγελική Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία".split(),
        MALE: "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Χρήστος".split(),
    },
    endings={FEMALE: "α", MALE: "ς"},
)
SCRIPTS = (LATIN, CYRILLIC, GREEK)

# Honorifics, keyed by the kind of <name> they imply in "<title> <name> <surname>".
TITLES = {
    FEMALE: "Doña Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Госпожа Пані Κυρία".split(),
    MALE: "Herr Monsieur Mr Señor Sir Sr Господин Пан Κύριος".split(),
    SURNAME: "Doctor Dr Mx Prof Professor Доктор".split(),
}
ABBREVIATED_TITLES = "Dr Mlle Mme Mr Mrs Ms Mx Prof Sr Sra".split()

# Slavic and Greek surname suffixes, most of which indicate gender.
SURNAME_SUFFIXES = (
    "ova ová eva ov ev ska ski sky enko ова ева ина ов ев ин ская ский ська ський енко ος ης ας ου"
).split()
